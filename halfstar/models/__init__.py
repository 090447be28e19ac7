"""Rating models. Parameters are stored as Spark tables, so model size can scale with the data.

Unless a function documents otherwise, all input ratings must be valid values on the rating scale.
"""
