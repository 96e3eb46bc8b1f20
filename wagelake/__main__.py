import sys

from wagelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
