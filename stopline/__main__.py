"""CLI entry point for `python -m stopline` and spark-submit."""

from stopline.cli import main

if __name__ == "__main__":
    main()
