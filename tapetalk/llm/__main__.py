from tapetalk.llm.cli import main

main()
