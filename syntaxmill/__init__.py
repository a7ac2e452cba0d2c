"""Part-of-speech tags, phrase-structure trees and typed dependencies for corpora, on Spark."""
