"""Declarative retailer feed configs that drive the generic loading and staging code."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from shelfsignal.functions.text_formats import (
    CURRENCY,
    ISO_DATE,
    MONEY,
    MONTH_FIRST_DATE,
    TextFormat,
)


@dataclass(frozen=True)
class BlockLayout:
    """Layout of a report made of weekly blocks, each preceded by a date marker line.

    A marker line is ``marker``, a space, then two digits each for month, day and year. A line whose
    first field starts with a label prefix or is in ``header_cells`` is not a sales record.
    """

    marker: str
    date_separator: str
    label_prefixes: tuple[str, ...]
    header_cells: tuple[str, ...] = ("Geography",)


@dataclass(frozen=True)
class StoreListConfig:
    """File layout and column mappings for a retailer's store lists.

    ``headers`` maps source headers to ``raw_stores`` columns. Banner aliases are case-insensitive.
    ``kept_columns`` lists the optional columns that apply to this retailer.
    """

    headers: Mapping[str, str]
    preamble_lines: int = 0
    name_column: str = "store_name"
    banner_column: str = "banner_name"
    banner_aliases: Mapping[str, str] = field(default_factory=dict)
    only_province: str | None = None
    encode_provinces: bool = False
    kept_columns: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one retailer's sales feed.

    ``file_columns`` names the fields by position, and ``store`` through ``promo_type`` map logical
    fields to raw columns. If ``blocks`` is unset, the files are flat with one header line. If
    ``store_label`` is set, the store number is parsed from that column. If ``store_list`` is unset,
    stores are derived from the sales data.
    """

    code: str
    retail_group: str
    file_columns: tuple[str, ...]
    store: str
    upc: str
    product: str = "product"
    dollars: str = "dollar_sales"
    units: str = "unit_sales"
    promo_dollars: str | None = None
    promo_units: str | None = None
    promo_type: str | None = None
    money_format: TextFormat = MONEY
    date_format: TextFormat = ISO_DATE
    blocks: BlockLayout | None = None
    store_label: str | None = None
    keeps_zero_rows: bool = False
    store_list: StoreListConfig | None = None

    @property
    def sales_table(self) -> str:
        """The name of the raw sales table."""
        return f"raw_{self.code}_sales"

    @property
    def stores_table(self) -> str:
        """The name of the raw store table."""
        return f"raw_{self.code}_stores"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """The columns of the raw sales table, in order."""
        derived = (
            "week_end_date",
            self.store,
            "unique_id",
            "loaded_at",
            "retail_group",
        )
        return (
            *self.file_columns,
            *(name for name in derived if name not in self.file_columns),
        )


# Markers, labels and header names below are spelled as in the retailers' files.
_WEEKLY_BLOCKS = BlockLayout(
    marker="Time:Week Ending",
    date_separator="-",
    label_prefixes=(
        "Product & Geography Sales Metrics",
        "Brand",
        "Sales Organizations",
        "Vendor",
    ),
)

CCL = Feed(
    code="ccl",
    retail_group="Corvale Coop",
    file_columns=("geography", "product", "upc_id", "dollar_sales", "unit_sales"),
    store="geography",
    upc="upc_id",
    blocks=_WEEKLY_BLOCKS,
    store_list=StoreListConfig(
        headers={
            "Geography": "geography",
            "Store Number": "store_no",
            "Store Name": "store_name",
            "Address": "address",
            "City Name": "city",
            "Postal Code": "postal_code",
            "Division Name": "division",
            "Store Status": "store_status",
        },
        preamble_lines=3,
        name_column="geography",
        banner_column="division",
        only_province="AB",
    ),
)

PFG = Feed(
    code="pfg",
    retail_group="Pellarin Food Group",
    file_columns=("geography", "product", "upc_id", "dollar_sales", "unit_sales"),
    store="geography",
    upc="upc_id",
    blocks=_WEEKLY_BLOCKS,
    store_list=StoreListConfig(
        headers={
            "Store Number": "store_no",
            "Store Name": "store_name",
            "Address": "address",
            "City Name": "city",
            "Province Name": "province",
            "Postal Code": "postal_code",
            "Banner Name": "banner_name",
            "Store Status": "store_status",
        },
        encode_provinces=True,
    ),
)

SBY = Feed(
    code="sby",
    retail_group="Selbrook",
    file_columns=(
        "geography",
        "product",
        "upc_no",
        "dollar_sales_all_sales",
        "unit_sales_all_sales",
    ),
    store="store_id",
    upc="upc_no",
    dollars="dollar_sales_all_sales",
    units="unit_sales_all_sales",
    blocks=BlockLayout(
        marker="Time:Promo Week Ending",
        date_separator="",
        label_prefixes=(
            "Product & Geography Sales Metrics",
            "Selbrook Brand",
            "Selbrook Sales Organizations",
            "Vendor",
        ),
        header_cells=("Geography", "Unit Sales All Sales"),
    ),
    store_label="geography",
    keeps_zero_rows=True,
    store_list=StoreListConfig(
        headers={
            "Geography": "geography",
            "Store No": "store_no",
            "Store Name": "store_name",
            "Division Name": "division",
            "Format Name": "format_name",
            "Banners Name": "banner_name",
            "Store Address": "address",
            "Store Status - 52 Weeks": "store_status",
            "City Name": "city",
            "Province Name": "province",
            "Postal Code": "postal_code",
        },
        preamble_lines=7,
        name_column="geography",
        kept_columns=("division", "format_name"),
    ),
)

LCL = Feed(
    code="lcl",
    retail_group="Lorncliff",
    file_columns=(
        "promo_year",
        "promo_year_week",
        "week_end_date",
        "upc_description",
        "upc",
        "site_number",
        "sales_amount",
        "units",
        "promo_sales",
        "promo_units",
    ),
    store="site_number",
    upc="upc",
    product="upc_description",
    dollars="sales_amount",
    units="units",
    promo_dollars="promo_sales",
    promo_units="promo_units",
    money_format=CURRENCY,
    store_list=StoreListConfig(
        headers={
            "Division": "division",
            "Store Banner": "banner_name",
            "Store No": "store_no",
            "Store Name": "store_name",
            "Address": "address",
            "City": "city",
            "Prv": "province",
            "Postal Code": "postal_code",
        },
        banner_aliases={"nofuss": "NoFuss", "plain label store": "plain label"},
        kept_columns=("division",),
    ),
)

MTR = Feed(
    code="mtr",
    retail_group="Mirvault",
    file_columns=(
        "week_end_date",
        "store_no",
        "product",
        "dollar_sales",
        "unit_sales",
        "upc_id",
        "geography",
    ),
    store="store_no",
    upc="upc_id",
    date_format=MONTH_FIRST_DATE,
    store_list=StoreListConfig(
        headers={
            "Banner Description": "banner_name",
            "Operational Site": "store_no",
            "Store Name": "store_name",
            "Address": "address",
            "City": "city",
            "Province": "province",
            "Postal Code": "postal_code",
        },
        banner_aliases={"bare pantry": "Bare Pantry"},
    ),
)

FCL = Feed(
    code="fcl",
    retail_group="Fenwold Coop",
    file_columns=(
        "week_end_date",
        "major_department_name",
        "upc",
        "product_name",
        "store_number",
        "store_name",
        "address",
        "city",
        "province",
        "postal_code",
        "dollar_sales",
        "unit_sales",
        "promotion_type_code",
        "promotion_type_name",
    ),
    store="store_number",
    upc="upc",
    product="product_name",
    promo_type="promotion_type_name",
)

FEEDS = (CCL, PFG, SBY, LCL, MTR, FCL)
FEEDS_BY_CODE = {feed.code: feed for feed in FEEDS}
BLOCK_FEEDS = tuple(feed for feed in FEEDS if feed.blocks)
STORE_LIST_FEEDS = tuple(feed for feed in FEEDS if feed.store_list)
