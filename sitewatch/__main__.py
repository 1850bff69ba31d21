"""CLI entry point: run ``python -m sitewatch``, or pass this file to ``spark-submit``."""

from sitewatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
