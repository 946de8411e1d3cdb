"""Entry point for `python -m formline` and for `spark-submit`."""

from formline.cli import main

if __name__ == "__main__":
    main()
