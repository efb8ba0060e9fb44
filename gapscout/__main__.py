from gapscout.cli import main

main()
