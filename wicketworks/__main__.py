from wicketworks.cli import main

main()
