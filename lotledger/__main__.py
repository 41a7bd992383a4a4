"""Entry point for ``python -m lotledger``."""

from lotledger.cli import main

if __name__ == "__main__":
    main()
