from tapetalk.cli import main

main()
