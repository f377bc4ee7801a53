"""Entry point for the corpus CLI: ``python -m orderloom.llm --help``."""

from orderloom.llm.cli import main

if __name__ == "__main__":
    main()
