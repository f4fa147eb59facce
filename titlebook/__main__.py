from titlebook.cli import main

main()
