"""Command-line entry point: ``python -m wakeline.llm --help``."""

from wakeline.llm.cli import main

main()
