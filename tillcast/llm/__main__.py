"""``python -m tillcast.llm`` runs one of the corpus reports."""

import sys

from tillcast.cli import main
from tillcast.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
