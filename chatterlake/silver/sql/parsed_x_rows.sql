-- The raw X rows beside their parsed columns.
FROM x_rows JOIN ${x_conform_columns} USING (seq)
