"""Entry point for ``python -m gridhaul`` and for spark-submit."""

from gridhaul.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
