"""Readers and writers for input tables, CSV folder trees and incrementally updated tables."""
