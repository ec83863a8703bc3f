"""End-to-end jobs over named tables in a folder. Every job is a function of
``(spark, folder)`` returning a DataFrame; jobs that persist their result write it under
the shared folder (``rivulet.session.new_work_dir``) and return the written table.

Reference SQL for a job, where its result can be stated in SQL, sits beside it as a
``*_SQL`` constant over views named like the tables; tests compare the two.
"""
