"""Run the CLI with ``python -m claimflow``."""

from claimflow.cli import main

if __name__ == "__main__":
    main()
