"""Entry point for ``python -m strandwise``."""

from strandwise.cli import main

if __name__ == "__main__":
    main()
