"""Entry point for ``python -m gaugebook.llm`` and spark-submit."""

from gaugebook.llm.cli import main

if __name__ == "__main__":
    main()
