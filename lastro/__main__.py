"""CLI entry point for ``python -m lastro`` and ``spark-submit``."""

from lastro.cli import main

if __name__ == "__main__":
    main()
