SELECT cid, cname FROM school_classes
