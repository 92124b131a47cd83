"""Entry point for ``python -m tabforge`` and for ``spark-submit``."""

from tabforge.cli import main

if __name__ == "__main__":
    main()
