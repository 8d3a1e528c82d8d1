"""Run a job with ``python -m matchframe`` or ``spark-submit``."""

from matchframe.cli import main

if __name__ == "__main__":
    main()
