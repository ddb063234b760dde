"""CLI entry point for ``python -m ingotrisk`` and ``spark-submit ingotrisk/__main__.py``."""

from ingotrisk.cli import main

if __name__ == "__main__":
    main()
