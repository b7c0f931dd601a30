"""Jobs: inputs, operators and table writes put together.

Functions named after a job take ``(spark, base)`` where ``base`` is the folder
holding the stored tables, and return the job's result as a DataFrame.
"""
