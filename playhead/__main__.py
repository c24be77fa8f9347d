"""Entry point for `python -m playhead` and for spark-submit."""

from playhead.cli import main

if __name__ == "__main__":
    main()
