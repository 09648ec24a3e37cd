"""CLI entry point for the corpus queries: ``python -m slotwise.llm list``."""

from slotwise import llm
from slotwise.cli import main

if __name__ == "__main__":
    main(packages=[llm])
