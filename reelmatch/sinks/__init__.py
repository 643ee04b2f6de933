"""Writers for tables, an SQL database, report workbooks and text exports."""
