from cytoweave.cli import main

raise SystemExit(main())
