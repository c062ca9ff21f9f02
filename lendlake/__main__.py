from lendlake.cli import main

main()
