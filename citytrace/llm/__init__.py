"""Preparation of training text: tokens, packing, deduplication, filters, search.

Every operator takes DataFrames and returns DataFrames; numpy code runs inside
Spark tasks on Arrow batches. The rest of the library does not import this
package.
"""
