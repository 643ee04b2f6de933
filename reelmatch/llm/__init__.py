"""Operators that prepare a corpus for training language models.

Nothing else in the package depends on this subpackage. Unless an operator documents otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
- texts are processed whole, so a task's memory usage is proportional to its longest text;
- unused columns pass through, and an output column overwrites any input column of the same name;
- an empty input produces an empty result with the usual schema.
"""
