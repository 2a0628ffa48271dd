"""Named queries.

Each query takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected.  Parameters have the defaults the
dashboard uses and can be overridden by keyword.
"""
