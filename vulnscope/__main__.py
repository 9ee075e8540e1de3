from vulnscope.cli import main

main()
