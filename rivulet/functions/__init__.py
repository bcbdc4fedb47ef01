"""Column functions: splitting, string length, reading parsing and rendering.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from rivulet.functions.readings import parse_reading, render_reading
from rivulet.functions.text import split_keep_inner, starts_with, utf16_length

__all__ = ["parse_reading", "render_reading", "split_keep_inner", "starts_with", "utf16_length"]
