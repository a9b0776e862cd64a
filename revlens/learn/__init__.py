"""Spark ML pieces: title word vectors, category encodings, rating trees and their checks."""
