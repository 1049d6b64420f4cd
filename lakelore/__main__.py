"""Entry point for ``python -m lakelore`` and ``spark-submit``."""

from lakelore.cli import main

if __name__ == "__main__":
    main()
