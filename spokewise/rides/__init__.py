"""Analyses of a bike-share system modeled as a graph of stations and trips."""
