"""Entry point for `python -m forumlake` and for spark-submit."""

from forumlake.cli import main

if __name__ == "__main__":
    main()
