"""Entry point for ``python -m heatrank`` and for ``spark-submit``."""

from heatrank.cli import main

if __name__ == "__main__":
    main()
