"""Writers: landing layouts, stored tables and views, catalog registration."""
