"""Names and standard notices of widely used licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. Names must match word for word; notices allow edits."""

    label: str
    text: str
    is_notice: bool = False


COMMON_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

OTHER_NAMES = (
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# The opening text of each license, or of its recommended file header.
_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *COMMON_NAMES,
    *OTHER_NAMES,
    *(LicenseTemplate(label, text, is_notice=True) for label, text in _NOTICES.items()),
)
