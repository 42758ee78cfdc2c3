"""Structured Streaming jobs that keep warehouse tables up to date as trip files arrive.

Each job stores its checkpoint in the warehouse and resumes from it on restart. Given a trigger
`interval` such as '1 minute' it keeps running; otherwise it processes all available data and stops.
"""
