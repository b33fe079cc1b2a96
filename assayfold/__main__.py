"""Entry point for ``python -m assayfold`` and ``spark-submit``."""

from assayfold.cli import main

if __name__ == "__main__":
    main()
