from ocellus.cli import main

main()
