from eventferry.cli import main

raise SystemExit(main())
