"""Entry point for `python -m roadflow` and `spark-submit`."""

from roadflow.cli import main

if __name__ == "__main__":
    main()
