from fleettrail.cli import main

main()
