"""Entry point for ``python -m shelfsignal`` and ``spark-submit``."""

from shelfsignal.cli import main

if __name__ == "__main__":
    main()
