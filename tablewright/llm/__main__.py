"""CLI entry point. Run ``python -m tablewright.llm``, or pass this file to ``spark-submit``."""

from tablewright.llm.cli import main

if __name__ == "__main__":
    main()
