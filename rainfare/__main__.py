from rainfare.cli import main

raise SystemExit(main())
