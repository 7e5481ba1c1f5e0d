"""Entry point for ``python -m carerota`` and ``spark-submit``."""

from carerota.cli import main

if __name__ == "__main__":
    main()
