"""Command-line interface: ``python -m lakelore.llm JOB --data DIR [options]``."""

from lakelore.cli import main
from lakelore.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
