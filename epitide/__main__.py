"""Entry point for `python -m epitide` and spark-submit."""

from epitide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
