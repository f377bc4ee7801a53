"""Column expressions that use only built-in Spark functions and work with or without ANSI mode."""
