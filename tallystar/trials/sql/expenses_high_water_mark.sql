SELECT mark FROM expenses_mark
