"""Column expressions, which behave alike with ANSI mode on or off, and the NumPy steps that tasks take."""
