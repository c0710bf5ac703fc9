from ditchbook.cli import main

main()
