"""Runnable jobs: each takes a session and the folder holding the input tables.

A plan reads the tables it needs with their declared schemas, composes
operators and returns the result DataFrame. Plans that must leave tables or
files behind write them under a fresh folder of the session's shared
checkpoint root, or under an ``out_dir`` the caller passes.
"""
