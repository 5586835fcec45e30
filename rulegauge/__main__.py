from rulegauge.cli import main

main()
