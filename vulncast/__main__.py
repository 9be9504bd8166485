from vulncast.cli import main

main()
