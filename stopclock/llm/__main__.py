"""Corpus CLI entry point. Run ``python -m stopclock.llm`` or pass this file to spark-submit."""

from stopclock.llm.cli import main

if __name__ == "__main__":
    main()
