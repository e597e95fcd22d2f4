"""Table operators the reports are composed of.

Every operator takes and returns DataFrames (or Columns) and stays lazy, so a
report is one logical plan that Catalyst optimises as a whole.
"""
