"""Structured Streaming jobs over keyed logs, with restartable state.

Every job takes its output folder and its checkpoint folder as arguments. A
restart with the same checkpoint resumes from the saved position and state; a
new checkpoint replays the input from the start.
"""
