"""Entry point for `python -m cyclewatch` and for spark-submit."""

from cyclewatch.cli import main

if __name__ == "__main__":
    main()
