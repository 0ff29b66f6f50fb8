"""CLI entry point. Run ``python -m tideline``, or pass this file to ``spark-submit``."""

from tideline.cli import main

if __name__ == "__main__":
    main()
