"""Predefined queries. Each takes a SparkSession and the folder containing the input tables, and returns a DataFrame.

Plans that write output use a scratch folder that exists for the lifetime of the application.
To persist the output, call the underlying job in ``wattloom.jobs`` with your own output folder.
"""
